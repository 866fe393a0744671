"""Named reports and load jobs, each a DataFrame plan over the operators."""
