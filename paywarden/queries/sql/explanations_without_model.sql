SELECT * EXCLUDE (currency, merchant_category, channel, break_action) FROM explained_transactions
