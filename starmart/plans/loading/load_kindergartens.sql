SELECT service AS ece_id, row_id,
       nullif(org_name, '') AS org_name, nullif(org_type, '') AS org_type,
       nullif(authority, '') AS authority, nullif(add1_line1, '') AS add1_line1,
       nullif(add1_suburb, '') AS add1_suburb, if(add1_city <> '', city_id, NULL) AS city_id,
       translate(nullif(management_telephone, ''), '- ', '') AS management_telephone,
       translate(nullif(management_fax, ''), '- ', '') AS management_fax,
       places AS all_children, n_under_2s AS under_2s, n_age_0 AS age_0, n_age_1 AS age_1,
       n_age_2 AS age_2, n_age_3 AS age_3, n_age_4 AS age_4, n_age_5 AS age_5,
       nullif(notes, '') AS notes, listed_at
FROM services
