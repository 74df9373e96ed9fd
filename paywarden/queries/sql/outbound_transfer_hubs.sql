SELECT *, round(3500 + 100 * least(transfer_count, 30) + least(round(total_amount * 100) / 1500, 3500)) / 100
           AS pattern_risk_score
FROM sending_accounts
QUALIFY transfer_count >= greatest(5, round(quantile_cont(transfer_count, 0.95) OVER (), 6))
     OR total_amount >= round(quantile_cont(total_amount, 0.95) OVER (), 6)
