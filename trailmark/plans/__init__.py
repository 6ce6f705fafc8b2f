"""Jobs over a warehouse root: each reads the tables it needs under ``root``
and returns (or stores) the result of one warehouse step or report."""
