"""Models trained on the fact tables: response curves, forecasts, risk scores, clustering and attribution."""
