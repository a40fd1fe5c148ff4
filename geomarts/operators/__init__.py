"""Reusable DataFrame transformations.

Operators never persist their inputs. If an operator documents that it reads an input several times,
pass a stored table or the result of ``sources.scratch.materialize`` to avoid recomputation. The
result is the same either way.
"""
