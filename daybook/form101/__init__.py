"""Form 101, the monthly report of balances and turnover per ledger account, with CSV export and import."""
