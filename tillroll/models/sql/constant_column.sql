SELECT *, 'testing' AS test_column FROM ${stg_customers}
