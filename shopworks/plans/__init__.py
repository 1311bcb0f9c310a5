"""Analytics models as DataFrame transforms.

They take DataFrames and parameters (``as_of`` is always an argument, never
the clock) and return DataFrames. The only I/O is staging an intermediate
result in the shared checkpoint folder where a model needs several passes
over it (the RFM ranks).
"""
