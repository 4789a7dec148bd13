"""Estimators. Rows stay on the executors; only statistics that scale with model size are collected."""
