"""Business owners: the first listed user of a profile, when that user is the owner.

``business_user_ids`` is JSON text holding an array of ``{"role", "business_user_id"}`` objects.
A profile has an owner only when the text is one valid JSON array whose first element is an object
with ``role`` exactly ``"owner"``. The owner id is read as text: the digits of a number or the
content of a string, NULL when absent. A key repeated within an object keeps its last value.

The text is read in two steps, first the elements as text and then the first one as an object, since
Spark's variant type refuses repeated keys anywhere in the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsight.functions.json_text import STRICT_OPTIONS, single_document

OWNER_ROLE = "owner"

_SPACE = r"[ \t\n\r]*"


def first_user(text: Column, users: Column) -> Column:
    """``role`` and ``business_user_id`` of the first of ``users``, the elements of ``text``; NULL unless it is an object."""
    first = F.when(text.rlike(rf"^{_SPACE}\[{_SPACE}\{{"), F.get(users, 0))
    return F.from_json(first, "struct<role:string,business_user_id:string>", STRICT_OPTIONS)


def owner_outcome(business_user_ids: Column) -> Column:
    """Why a profile does or does not have an owner: ``null``, ``invalid``, ``not_array``,
    ``empty``, ``owner_first`` or ``other``."""
    text = business_user_ids
    valid = single_document(text, "string").isNotNull() | text.rlike(f"^{_SPACE}null{_SPACE}$")
    return (
        F.when(text.isNull(), "null")
        .when(~valid, "invalid")
        .when(~text.rlike(rf"^{_SPACE}\["), "not_array")
        .when(text.rlike(rf"^{_SPACE}\[{_SPACE}\]"), "empty")
        .when(first_user(text, single_document(text, "array<string>"))["role"] == OWNER_ROLE, "owner_first")
        .otherwise("other")
    )
