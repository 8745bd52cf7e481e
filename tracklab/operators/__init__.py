"""DataFrame-to-DataFrame operators over catalogue tables.

Operators never collect, print or write; the caller chooses the action.
"""
