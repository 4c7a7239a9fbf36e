WITH bills AS $monthly_bills, moves AS (
    SELECT later.cutoff // 100 AS bill_month, earlier.status AS from_status,
           later.status AS to_status, count(*) AS n_loans
    FROM bills earlier JOIN bills later USING (customer_id, obligation_id)
    WHERE later.month_no = earlier.month_no + 1
    GROUP BY ALL
)
SELECT *, n_loans / sum(n_loans) OVER (PARTITION BY bill_month, from_status) AS share FROM moves
