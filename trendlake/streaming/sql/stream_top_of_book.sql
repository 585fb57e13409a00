FROM ${top_of_book_series}
