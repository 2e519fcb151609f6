"""Plans: the ledger model, the named jobs and the refresh and publishing workflows."""
