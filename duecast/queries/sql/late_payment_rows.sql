SELECT seq, customer_id, obligation_id, cutoff,
       max(cutoff) OVER (PARTITION BY customer_id, obligation_id ORDER BY seq) AS newest_cutoff,
       (newest_cutoff // 10000 - cutoff // 10000) * 12
           + newest_cutoff // 100 % 100 - cutoff // 100 % 100 AS months_late,
       seq > min(seq) OVER (PARTITION BY customer_id, obligation_id, cutoff) AS seen_before
FROM loan_payments
WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL
QUALIFY cutoff < newest_cutoff
