"""Tests that a link's hash key matches the hash of its JSON serialization, with or without escaped characters."""

import json
from hashlib import md5

from pyspark.sql.functions import explode, lit

from tidevault.functions.hashing import link_key


def test_link_key_matches_json_hash_for_plain_and_escaped_keys(spark):
    keys = ["", "SKU-1", "a/b [c] {~}", 'say "hi"', "back\\slash", "line\n", "é😀"]
    keys_df = spark.range(1).select(explode(lit(keys)).alias("key"))
    hashed_df = keys_df.select(
        "key", link_key({"user": lit(7), "order": lit("x"), "product": keys_df.key})
    )
    for key, hash_key in hashed_df.collect():
        key_parts = [
            {"h": "order", "v": "x"},
            {"h": "product", "v": key},
            {"h": "user", "v": "7"},
        ]
        digest = md5(json.dumps(key_parts, separators=(",", ":")).encode()).digest()
        assert hash_key == int.from_bytes(digest[:8], signed=True)
