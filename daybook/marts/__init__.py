"""Daily turnover and balance marts, and the posting valuation they depend on."""
