SELECT product_category_name,
       raw_products.* EXCLUDE (product_category_name),
       product_category_name_english
FROM raw_products
LEFT JOIN raw_translation USING (product_category_name)
