"""Replay a log of mixed requests in bulk, with exactly the same result as sequential processing.

Each stored row, and each accepted write to it, is a *version* valid from its ``seq`` up to ``until``. All requests
are evaluated at once, each against the versions valid as of its own ``seq``. Because the versions depend on the
outcomes, evaluation starts from an initial guess and iterates until no outcome changes. Each outcome depends only
on earlier ones, so the only fixed point is the sequential result.
"""
