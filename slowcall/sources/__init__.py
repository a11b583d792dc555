"""Sources: tables, landed line files, written output text and generated workloads."""
