-- Where each of the `starts` stands after the last of its `steps`.
FROM ${trade_states} QUALIFY n = max(n) OVER (PARTITION BY id)
