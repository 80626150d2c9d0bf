SELECT *
FROM (VALUES ('April', 1), ('May', 2), ('June', 3), ('July', 4), ('August', 5))
    AS months (period_name, month_no)
