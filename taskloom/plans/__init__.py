"""Assignment planning: eligibility rules, cost estimation and plan optimisation."""
