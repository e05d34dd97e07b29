"""Brute-force Python statements of the parsing rules, used to check the Spark expressions."""

import json
import re

LABEL_NOISE = re.compile(r"[0-9()\[\]{}.]")


def feedback(text):
    """(Error, message) of a feedback text by the rules, with Python's strict JSON parser."""
    if text is None:
        return None, None
    try:
        doc = json.loads(text)
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    value = doc.get("global")
    if not isinstance(value, str) or "=" not in value:
        return None, None
    label, message = value.split("=", 1)
    return LABEL_NOISE.sub("", label.strip()), message.strip()


def owner(text):
    """(has_owner, buid) of a business user list by the rules."""
    if text is None:
        return False, None
    try:
        doc = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(doc, list) or not doc or not isinstance(doc[0], dict):
        return False, None
    first = doc[0]
    if first.get("role") != "owner":
        return False, None
    value = first.get("business_user_id")
    if value is None:
        return True, None
    return True, value if isinstance(value, str) else json.dumps(value)


def normalize(account):
    if account is None:
        return None
    return account.split("_")[1] if "_" in account else account
