"""Constants of the two analysis styles.

``full`` is the batch study (every listing joined, rows cleaned and
de-duplicated); ``lean`` is the interactive flavour (first listing only, every
review line kept).  Bins are right-closed: ``(edges[i], edges[i+1]]``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Bins:
    edges: tuple[float, ...]
    labels: tuple[str, ...]


# Price bands of the batch study; prices are capped into [0, 500] first.
PRICE_TIERS_FULL = Bins((0, 20, 50, 100, 500),
                        ("Budget (<$20)", "Mid-Range ($20-50)", "Premium ($50-100)", "Luxury (>$100)"))
# Price bands of the interactive view; prices are not capped.
PRICE_TIERS_LEAN = Bins((0, 25, 50, 100, 500),
                        ("Budget (<$25)", "Mid ($25–50)", "Premium ($50–100)", "Luxury (>$100)"))
# Catalogue rating bands.
RATING_TIERS_FULL = Bins((0, 3.5, 4.2, 5),
                         ("Low (≤3.5)", "Medium (3.5–4.2)", "High (>4.2)"))
RATING_TIERS_LEAN = Bins((0, 3, 4, 5), ("Low (0–3)", "Mid (3–4)", "High (4–5)"))
# Interactive sentiment bins of a star rating.
SENTIMENT_BINS = Bins((0, 2, 3, 5), ("Negative (1–2)", "Neutral (3)", "Positive (4–5)"))

# Review columns as exported (besides the shard name and the shard's row index).
REVIEW_COLUMNS = (
    "author_id", "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_tone", "eye_color", "skin_type", "hair_color", "product_id",
    "product_name", "brand_name", "price_usd",
)
# The shards of a complete review export.
REVIEW_SHARDS = tuple(f"reviews_{i:04d}.csv" for i in range(5))
REVIEW_IDENTITY = ("source_file", "row_index")

# Catalogue attributes the batch study attaches to every review.
FULL_PRODUCT_ATTRIBUTES = (
    "brand_id", "loves_count", "reviews", "size", "variation_type", "variation_value",
    "ingredients", "limited_edition", "new", "online_only", "out_of_stock", "is_exclusive",
    "highlights", "primary_category", "secondary_category", "tertiary_category", "child_count",
)
# Catalogue attributes the interactive view attaches (from the first listing).
LEAN_PRODUCT_ATTRIBUTES = (
    "loves_count", "reviews", "limited_edition", "new", "online_only", "out_of_stock",
    "is_exclusive", "primary_category", "secondary_category",
)

DEMOGRAPHICS = ("skin_tone", "eye_color", "skin_type", "hair_color")

# Null replacements of the batch study (helpfulness is filled with its median).
FULL_FILLS = {
    "is_recommended": 0,
    "review_text": "No Review",
    "review_title": "No Title",
    "skin_tone": "Unknown", "eye_color": "Unknown", "skin_type": "Unknown", "hair_color": "Unknown",
    "tertiary_category": "Unspecified",
    "highlights": "None",
    "ingredients": "Not Listed",
    "size": "Not Specified",
}

# Catalogue columns known to be mostly empty, dropped by the batch study.
SPARSE_PRODUCT_COLUMNS = ("variation_desc", "value_price_usd", "sale_price_usd",
                          "child_max_price", "child_min_price")

# The eight measures of the correlation study.
CORRELATION_VARIABLES = (
    "rating", "price_usd", "loves_count", "helpfulness", "total_feedback_count",
    "total_pos_feedback_count", "total_neg_feedback_count", "is_recommended",
)


@dataclass(frozen=True)
class Preset:
    name: str
    price_tiers: Bins
    rating_tiers: Bins
    extra: dict = field(default_factory=dict)


FULL = Preset("full", PRICE_TIERS_FULL, RATING_TIERS_FULL)
LEAN = Preset("lean", PRICE_TIERS_LEAN, RATING_TIERS_LEAN)
