"""DataFrame-to-DataFrame operators: shredding, entity pivots, hierarchy walks."""
