SELECT * FROM ${above_decade_average}
