"""Portfolio reports for the pricing team: outcomes, markets, discounts and customers."""
