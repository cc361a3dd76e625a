"""Multi-step runs: a full build of the shop project and incremental
refreshes of stored current-state tables."""
