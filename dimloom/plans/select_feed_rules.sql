-- Enabled rules of the customer feed, named with a schema prefix and mixed case.
SELECT audit_rule_id, audit_rule_name, description, sql_constraint, kind, severity
FROM audit_rules
WHERE enabled AND lower(table_name) = lower(split_part('Load_Schema.CUSTOMER_LOAD', '.', -1))
