"""End-to-end jobs: the flight tiers, the employee versions, aircraft traffic."""
