SELECT sigla_uf, bk_tributo, mes, forecast, actual FROM ${yearly_forecasts} WHERE year = 2024
