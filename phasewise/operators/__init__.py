"""Table-level operators: flattening, child tables, versions, filters, reports."""
