"""DataFrame operators shared by the jobs: aggregates, routing, order-dependent
operators (carry-forward, snapshots, top-k), records, graphs and materialisation."""
