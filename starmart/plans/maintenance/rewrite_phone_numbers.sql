SELECT DISTINCT row_id, ece_id, translate(k.management_telephone, '- ', '') AS management_telephone,
       translate(k.management_fax, '- ', '') AS management_fax
FROM kindergartens k
WHERE regexp_matches(concat(k.management_telephone, k.management_fax), '[- ]')
