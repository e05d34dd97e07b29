"""adsight: ad-review analytics on Spark.

Joins ads to creatives, pictures, reviews, campaigns, accounts, managers and owners; turns review
feedback into error labels; counts errors by owner, account, label and day; and keeps these reports
current in batch and streaming jobs. Start with ``adsight.jobs`` (one function per report) or run
``python -m adsight --help``.
"""
