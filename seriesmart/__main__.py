from seriesmart.cli import main

main()
