"""DataFrame-to-DataFrame operators: filters, rules, routing, and skew-safe building blocks."""
