SELECT
    regulation_code, regulation_name, data_category, country, authority,
    country = (SELECT region FROM dataset_list WHERE position = 1) AS matches_active_dataset,
    (SELECT count(*) FROM regulation_violations WHERE regulation_code = law.regulation_code)
        AS open_violation_count
FROM regulations AS law
