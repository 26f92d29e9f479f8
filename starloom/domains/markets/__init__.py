"""Stock prices and exchange rates: returns, risk metrics and currency conversion."""
