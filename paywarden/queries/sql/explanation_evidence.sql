SELECT transaction_id, explanation_priority,
       concat('amount ', amount::DECIMAL(18, 2), ' ', currency, '; merchant category ', merchant_category,
              '; channel ', channel, '; rule score ', rule_based_risk_score, '; ML anomaly percentile 0.0',
              '; reconciliation break ' || nullif(reconciliation_break_type, '')
                  || ' with ' || reconciliation_severity || ' severity') AS evidence_summary
FROM explained_transactions
