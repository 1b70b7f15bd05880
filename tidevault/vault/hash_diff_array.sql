WITH joined AS (
    SELECT address_id,
           [coalesce(value, '') FOR value IN
            [address_type, country, region, city, street_address, postal_code, apartment, is_default::TEXT]] AS parts,
           list_position([part != '' FOR part IN parts], true) AS first_filled,
           ('0x' || left(md5(coalesce(array_to_string(parts[first_filled:], '|'), '')), 16))::UBIGINT AS unsigned
    FROM user_addresses
)
SELECT address_id, (unsigned - (unsigned::HUGEINT >> 63 << 64))::BIGINT AS hash_diff FROM joined
