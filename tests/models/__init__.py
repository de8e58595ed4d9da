"""Brute-force Python reference implementations of the jobs. They share no code with the library.

Each takes the input tables as lists of dictionaries and yields the job's output rows as tuples.
"""
