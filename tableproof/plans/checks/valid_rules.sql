SELECT rules.*
FROM quality_rules AS rules
JOIN {{retail_columns}} AS own USING (table_name, column_name)
LEFT JOIN {{retail_columns}} AS other
    ON other.table_name = if(rule_type = 'references', other_table, rules.table_name)
    AND other.column_name = other_column
WHERE CASE rule_type
    WHEN 'between' THEN own.data_type SIMILAR TO '[a-z]*int|decimal.*|float|double'
    WHEN 'allowed' THEN own.data_type = 'string'
    WHEN 'references' THEN own.data_type = other.data_type
    WHEN 'not_before' THEN own.data_type = 'timestamp_ntz' AND other.data_type = 'timestamp_ntz'
    ELSE rule_type IN ('not_null', 'unique') END
