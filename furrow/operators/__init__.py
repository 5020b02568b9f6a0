"""DataFrame -> DataFrame operators of the irrigation flow.

Operators are stateless column logic, grouping, joins and windows.  They take
thresholds and column choices as parameters (with the contract defaults), so
the same operator serves a batch job and a streaming query.
"""
