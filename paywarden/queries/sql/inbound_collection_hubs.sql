SELECT *, round(3500 + 100 * least(4 * unique_sources, 30) + least(round(total_amount * 100) / 1500, 3500)) / 100
           AS pattern_risk_score
FROM receiving_accounts
QUALIFY unique_sources >= greatest(5, round(quantile_cont(unique_sources, 0.95) OVER (), 6))
     OR total_amount >= round(quantile_cont(total_amount, 0.95) OVER (), 6)
