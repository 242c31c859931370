SELECT doc_id, employee_id, number AS reports_to, extension::VARCHAR AS extension,
       if(number IS NULL, e.reports_to, NULL) AS lost_value
FROM (SELECT *, if(regexp_full_match(reports_to, ' *[+-]?[0-9]+ *'), try_cast(reports_to AS BIGINT), NULL) AS number
      FROM shop_employees) e
