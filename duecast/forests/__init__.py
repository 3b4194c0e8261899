"""Regression forests grown to full depth, so model size scales with the number of training rows.

Each tree is built in two phases. The top tree is split using full passes over the data, until each leaf's rows fit in
one task. The rows are then shuffled once, and tasks grow the subtrees locally. Subtrees are stored in a table, and rows
are routed to them for scoring; only the top trees are collected to the driver.
"""
