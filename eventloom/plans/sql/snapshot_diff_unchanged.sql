SELECT 'extra' AS side, '' AS row_json, 0::BIGINT AS n WHERE false
