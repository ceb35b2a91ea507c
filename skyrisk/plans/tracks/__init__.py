"""Time-series reports on aircraft tracks."""
