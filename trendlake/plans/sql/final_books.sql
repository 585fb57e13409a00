-- The book after each market's last message.
WITH wanted AS (FROM ${book_messages} QUALIFY n = max(n) OVER (PARTITION BY market))
FROM ${books_after}
