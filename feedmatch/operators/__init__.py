"""DataFrame-to-DataFrame operators: validation, matching, reporting, faults and audit."""
