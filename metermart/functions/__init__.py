"""Column expressions shared by the operators: exact rounding, wall-clock time, labels, grid."""
