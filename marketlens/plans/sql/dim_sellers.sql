-- Sellers with a hashed key.
SELECT md5(seller_id) AS seller_key, seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
