"""Column-level functions: derived features, money, hashing and text forms."""

from estately.functions.columns import (
    amenity_score, bhk_sqft, clean_text, digest, fold, format_money, has_photos,
    hash_bucket, is_train, join_choices, long_product, months_to_availability, near_it_hub,
    round_money, total_price, value_text,
)

__all__ = [
    "amenity_score", "bhk_sqft", "clean_text", "digest", "fold", "format_money", "has_photos",
    "hash_bucket", "is_train", "join_choices", "long_product", "months_to_availability",
    "near_it_hub", "round_money", "total_price", "value_text",
]
