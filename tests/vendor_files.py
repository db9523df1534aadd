"""Synthetic vendor CSV files for tests, including malformed records."""

HISTORY_FILES = {
    "000001.csv": (
        "日期,开盘,收盘,最高,最低,成交量,成交额,振幅,涨跌幅,涨跌额,换手率\r\n"
        '2024-01-02,10,10.5,11,9,"1,204.50",5,1,2,3,4\r\n'
        "2024-01-03,10.6,,11,9,100,5,1,2,3,4\r\n"
        "2024-02-30,1,1,1,1,1,1,1,1,1,1\r\n"
        "2024-01-05,10.8,11,11,9,100,5,1,2,3,4\r\n"
        "2024-01-04,10.7,-,11,9,100,5,1,2,3,4\r\n"
        "2019-12-31,1,1,1,1,1,1,1,1,1,1\r\n"
    ),
    "others.csv": (
        "股票代码,收盘,开盘,日期,最高,最低,成交量,成交额,涨跌幅,涨跌额,换手率\n"
        "000002,7,6,2024-01-02,8,5,1,1,1,1,1\n"
        ",7,6,2024-01-02,8,5,1,1,1,1,1\n"
        "delisted,7,6,2024-01-02,8,5,1,1,1,1,1\n"
    ),
}
SNAPSHOT_FILE = (
    "序号,代码,名称,最新价,涨跌幅,涨跌额,成交量,成交额,最高,最低,今开,昨收,换手率\n"
    '1,000001,"Made Up, Ltd",12,1,1,100,1200,13,11,11.5,11.9,3.5\n'
    "2,,No Code,1,1,1,1,1,1,1,1,1,1\n"
)
INDEX_FILE = "date,open,high,low,close\n2024-01-02,1,2,1,2"
