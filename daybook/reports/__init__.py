"""Internal bank reports on balances, turnover and accounts, built on the marts."""
