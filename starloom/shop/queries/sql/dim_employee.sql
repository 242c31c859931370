SELECT row_number() OVER (ORDER BY employee_id, first_name, last_name, extension, email, office_id, job_name)
           AS sk_employee, *
FROM (SELECT DISTINCT employee_id, first_name, last_name, extension::VARCHAR AS extension, email,
                      office_id::VARCHAR AS office_id, job_name, NULL::BIGINT AS report_to
      FROM shop_employees)
