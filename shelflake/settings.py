"""Settings shared by the jobs.

Every value here is a default; the jobs take each one as an argument so a
deployment can override it without editing code.
"""

from __future__ import annotations

# Image shown for a listing whose image URL could not be read.
PLACEHOLDER_IMAGE_URL = "https://static.shelflake.invalid/placeholder.png"

# Search address of the shop; the category's search terms go into parameter k.
SEARCH_URL = "https://shop.example.test/s"

# Result pages requested per category when a target does not say.
DEFAULT_MAX_PAGES = 19

# Run-time formats: row stamp, run-file stem and stage-mark date.
RUN_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
FILE_STEM_FORMAT = "yyyyMMdd_HHmmss"
MARK_FORMAT = "yyyy-MM-dd"

# Mark used by a stage that has never run.
EPOCH_MARK = "1970-01-01"

# Catalog names of the published tables and view.
DATABASE = "listings_lake"
SILVER_TABLE = "products_silver"
GOLD_TABLE = "products_gold"
LATEST_VIEW = "products_gold_latest"

# Mis-decoded rupee sign (UTF-8 bytes read as Windows-1252) and its repair.
MISDECODED_RUPEE = "â‚¹"
RUPEE = "₹"
