-- uses: feed_products
SELECT response_id, position,
       try_cast(if(json_type(product, 'id') LIKE '%INT', product ->> 'id', NULL) AS BIGINT)
           AS product_id,
       if(json_type(product, 'title') = 'VARCHAR', product ->> 'title', NULL) AS title,
       if(json_type(product, 'brand') = 'VARCHAR', product ->> 'brand', NULL) AS brand,
       if(json_type(product, 'category') = 'VARCHAR', product ->> 'category', NULL) AS category,
       if(json_type(product, 'price') SIMILAR TO '.*INT|DOUBLE', product ->> 'price', NULL)::DOUBLE
           AS price,
       try_cast(if(json_type(product, 'stock') LIKE '%INT', product ->> 'stock', NULL) AS BIGINT)
           AS stock,
       if(json_type(product, 'tags') = 'ARRAY' AND json_type(product, '$.tags[*]') <@ ['VARCHAR'],
          product ->> '$.tags[*]', NULL) AS tags
FROM feed_products
