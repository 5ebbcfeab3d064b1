"""Jobs that fit models to quote data: scalers, factors, regimes and forecasters."""
