"""Top-N recommendations of unrated items over the full catalog, without scoring every pair.

All results are exact. An initial set of candidates is scored first, and the n-th best score becomes
the user's *threshold*. The remaining items are sorted by a cheap *upper bound* on their score, so
those whose bound falls below the threshold can be pruned.
"""

from playlore.recommend.by_mood import top_by_mood
from playlore.recommend.newcomers import top_for_newcomers

__all__ = ["top_by_mood", "top_for_newcomers"]
