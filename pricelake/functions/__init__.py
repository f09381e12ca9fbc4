"""Column expressions: draws, dates, numbers, seller figures and object paths.

Every function here returns a native Spark ``Column``, so it runs inside
whole-stage code generation on the executors.
"""
