WITH joined AS (
    SELECT order_item_id,
           format('{}|{}|{}|{}|{}|{}', quantity, unit_price::VARCHAR, total_price::VARCHAR,
                  product_name_snapshot, product_category_snapshot, product_brand_snapshot) AS text,
           ('0x' || left(md5(coalesce(text, '')), 16))::UBIGINT::HUGEINT AS unsigned
    FROM order_items
)
SELECT order_item_id, (unsigned - (unsigned >> 63 << 64))::BIGINT AS typed_hash, text IS NULL AS collapsed FROM joined
