-- The value rows of product attributes, with their attribute's code.
SELECT v.*, a.attribute_code AS code
FROM catalog_product_value v
JOIN eav_attribute a USING (attribute_id)
WHERE a.entity_type_code = 'catalog_product'
