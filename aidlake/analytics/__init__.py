"""Beneficiary, spending and compliance analytics for the state aid register.

Throughout this package, an aid is a distinct (anno, car, cor) key. Amounts are aggregated as
described in ``aidlake.operators.valuation``, so republished aids are not double-counted.
"""
