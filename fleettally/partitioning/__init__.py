"""Skew-resistant joins, running totals, medians and connected components.

One device may send a third of all messages. These utilities compute exact results without
processing all the rows of such a hot key in a single task.
"""
