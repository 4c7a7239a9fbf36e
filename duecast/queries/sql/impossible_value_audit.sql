WITH checks AS (
    SELECT 'scoring_loans' AS table_name, seq, unnest(map_entries(MAP {
               'period_not_a_month': period::VARCHAR !~ '[1-9]...(0[1-9]|1[0-2])'})) AS checked
    FROM scoring_loans
    UNION ALL
    SELECT 'loan_outcomes', seq, unnest(map_entries(MAP {
               'period_not_a_month': period::VARCHAR !~ '[1-9]...(0[1-9]|1[0-2])',
               'label_not_0_or_1': label NOT IN (0, 1),
               'negative_amount': amount < 0,
               'negative_overdue': overdue < 0,
               'negative_principal': principal < 0,
               'negative_total_debt': total_debt < 0,
               'negative_installment': installment < 0,
               'negative_paid_before_due': paid_before_due < 0,
               'negative_month_paid': month_paid < 0}))
    FROM loan_outcomes
    UNION ALL
    SELECT 'loan_payments', seq, unnest(map_entries(MAP {
               'cutoff_not_a_date': cutoff NOT BETWEEN 10000101 AND 99991231
                   OR (cutoff IS NOT NULL AND try_strptime(cutoff::VARCHAR, '%Y%m%d') IS NULL),
               'first_paid_on_not_a_date': first_paid_on NOT BETWEEN 10000101 AND 99991231
                   OR (first_paid_on IS NOT NULL
                       AND try_strptime(first_paid_on::VARCHAR, '%Y%m%d') IS NULL),
               'last_paid_on_not_a_date': last_paid_on NOT BETWEEN 10000101 AND 99991231
                   OR (last_paid_on IS NOT NULL
                       AND try_strptime(last_paid_on::VARCHAR, '%Y%m%d') IS NULL),
               'negative_installment': installment < 0,
               'negative_payment': total_paid < 0,
               'payment_dates_reversed': first_paid_on > last_paid_on}))
    FROM loan_payments
    UNION ALL
    SELECT 'customer_profiles', seq, unnest(map_entries(MAP {
               'load_not_a_date': loaded NOT BETWEEN 10000101 AND 99991231
                   OR (loaded IS NOT NULL AND try_strptime(loaded::VARCHAR, '%Y%m%d') IS NULL),
               'age_out_of_range': age < 0 OR age > 120}))
    FROM (SELECT *, 10000 * ingestion_year::BIGINT + 100 * ingestion_month + ingestion_day AS loaded
          FROM customer_profiles)
    UNION ALL
    SELECT 'loan_scores', seq, unnest(map_entries(MAP {
               'score_cutoff_not_a_month': score_cutoff::VARCHAR !~ '[1-9]...(0[1-9]|1[0-2])',
               'p_pay_out_of_range': NOT isnan(p_pay) AND (p_pay < 0 OR p_pay > 1),
               'p_arrears_out_of_range': NOT isnan(p_arrears) AND (p_arrears < 0 OR p_arrears > 1),
               'p_cure_out_of_range': NOT isnan(p_cure) AND (p_cure < 0 OR p_cure > 1)}))
    FROM loan_scores
)
SELECT table_name, checked.key AS rule, count(*) FILTER (checked.value) AS n_rows,
       n_rows / count(*) AS share, min(seq) FILTER (checked.value) AS first_seq
FROM checks
GROUP BY table_name, checked.key
