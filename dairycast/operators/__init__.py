"""DataFrame operators of the forecasting job, from cleaning to report figures."""
