WITH clients AS (
    SELECT * FROM shop_clients WHERE client_id IS NOT NULL QUALIFY doc_id = min(doc_id) OVER (PARTITION BY client_id)
), owners AS (
    SELECT * FROM shop_orders QUALIFY doc_id = min(doc_id) OVER (PARTITION BY order_id)
), checks AS (
    SELECT * FROM shop_payments QUALIFY check_id IS NULL OR doc_id = min(doc_id) OVER (PARTITION BY client_id, check_id)
), accounts AS (
    SELECT client_id, credit_limit,
           (SELECT coalesce(sum(quantity * price_one::DECIMAL(18, 2)), 0)
            FROM owners o JOIN shop_orderdetails l USING (order_id) WHERE o.client_id = c.client_id) AS debit,
           (SELECT coalesce(sum(amount::DECIMAL(18, 2)), 0) FROM checks p WHERE p.client_id = c.client_id) AS credit
    FROM clients c
)
SELECT client_id, credit_limit, debit::DOUBLE AS billed, credit::DOUBLE AS paid, (debit - credit)::DOUBLE AS balance,
       debit - credit > credit_limit::DECIMAL(38, 2) AS over_limit
FROM accounts
